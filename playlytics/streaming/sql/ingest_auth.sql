SELECT ts, sessionId, level, itemInSession, city, zip, state, userAgent, lon, lat, userId,
       lastName, firstName, gender, registration, success, year, month, day
FROM decoded_messages
WHERE topic = 'auth_events'

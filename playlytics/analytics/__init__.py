"""Reports on music, audience, traffic and abuse.

Arguments named ``listens``, ``page_views`` or ``logins`` use the warehouse table schemas;
arguments prefixed with ``staged`` use the staging schemas.
"""

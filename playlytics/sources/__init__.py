"""Event sources and sinks: the broker, the stage and the warehouse."""

"""Output sinks: stored tables, the serving cache, the outbox, a key-value store and a database."""

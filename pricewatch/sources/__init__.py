"""Table readers with declared schemas, history writers and the alert outbox sink."""

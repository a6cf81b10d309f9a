"""Writers for tables, report pages, archives and the message outbox. They never send messages."""

"""Messages for students, groups, channels and staff. They are queued or stored, never sent."""

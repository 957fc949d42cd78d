"""What jobs need from their cluster: a session, shared folders, size checks and threads."""

"""What every job needs around it: a session, shared files, scratch tables and parallel actions."""

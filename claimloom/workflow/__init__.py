"""Process mining on the status log: time in status, transitions, variants, backlog and outcomes."""

"""DataFrame operators over speed readings, collision reports and task logs."""

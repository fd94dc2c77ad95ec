"""The batch jobs, from reading the exports to publishing the attendance report."""

"""Read-only queries over the clock and audit histories for payroll, auditors and data owners."""

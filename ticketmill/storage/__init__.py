"""Tables and scratch directories on shared storage."""

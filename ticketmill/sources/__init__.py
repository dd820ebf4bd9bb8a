"""Data sources: the ticket service, the weather archive and the landing zone."""

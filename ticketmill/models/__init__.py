"""Statistical and machine-learning models of tickets."""

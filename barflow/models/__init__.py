"""Training and evaluation of next-day direction models."""

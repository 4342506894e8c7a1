"""Continuous maintenance of the line fact from the landing logs read as streams."""

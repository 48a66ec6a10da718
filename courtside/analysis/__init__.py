"""Team, player and injury analysis beyond the standard reports."""

"""Models trained on the access log and the population register."""

"""Trainable detectors: seven classifier families on the 27 features, and two character-level URL networks."""

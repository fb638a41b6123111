"""Fitted stages of the signal models: scaling, label codes, members, ensemble."""

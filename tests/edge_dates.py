"""The as-of time of the hand-made payments."""

import datetime as dt

EDGE_AS_OF = dt.datetime(2025, 3, 1)

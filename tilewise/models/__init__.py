"""Models trained on trip data. A fitted model is a small DataFrame that can be saved and loaded like any table."""

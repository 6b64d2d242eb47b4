"""Item neighbors, top-N charts and recommendations that do not require a factor model."""

"""Models trained on historical fleet data. Each is saved to its ``output`` folder and reloaded for scoring."""

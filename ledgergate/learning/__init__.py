"""Models trained on the existing sheet to predict flags, draft lines and detect anomalies."""

"""Additional HR analytics: scorecards, history, retention, participation and pay. Results are not rounded."""

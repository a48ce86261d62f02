"""Report plans: the dashboard's headline figures, hourly series and search reports."""

"""Reports on company control by controller, time and location."""

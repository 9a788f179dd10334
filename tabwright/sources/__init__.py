"""Input readers, and writers for reports, submissions and persisted tables."""

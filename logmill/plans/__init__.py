"""End-to-end plans: the batch layer build, publishing, drill-down and mock loads."""

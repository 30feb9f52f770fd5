"""DataFrame -> DataFrame operators for web KPIs, cell dwell time and next-place models."""

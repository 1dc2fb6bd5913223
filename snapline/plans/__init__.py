"""Jobs and reports: the sync job, retention, and the reports over a folder of exported tables."""

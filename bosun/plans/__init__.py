"""Jobs: loads into the stored tables, snapshot refreshes and the entry points
that compute each report from a folder of landed feeds."""

"""Writers for the audit table, the outcome-partitioned record table, the text log and the console."""

"""Writers: checked appends to existing tables, day-partition overwrite, the error log."""

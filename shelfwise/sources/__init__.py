"""Reading extracts, workbooks and operational databases."""

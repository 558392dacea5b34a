"""Sources and sinks: the CSV drop folder, the spreadsheet snapshot, rates and tables."""

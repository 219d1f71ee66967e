"""Sources and sinks: tab-separated text, CSV reports, typed columnar tables."""

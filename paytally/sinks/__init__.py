"""Writers of the summary tables and exports."""

"""The star schema and its refresh jobs."""

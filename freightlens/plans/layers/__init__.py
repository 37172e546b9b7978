"""The bronze, silver and gold layers: cleaning, data marts and refresh jobs."""

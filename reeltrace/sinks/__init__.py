"""Writers for the formats delivered to users and downstream tools: dump files, ZIP archives and the CSV report."""

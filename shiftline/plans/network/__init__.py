"""Trip network analyses: flows, routes, zones and hotspots."""

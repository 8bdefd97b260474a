"""Stage one: load source extracts into the hubs, links and satellites of a raw data vault."""

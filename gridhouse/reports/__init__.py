"""Reports on the galaxy schema. Each takes a stored or live `GalaxyReader` and returns a DataFrame.

Power is additive across assets but not over time: 1 MW for one minute counts as 1/60 MWh.
Percentages are averaged over the underlying rows and never summed.
"""

"""The claim model: facts, per-claim rollups, the claim master and the five KPI reports."""

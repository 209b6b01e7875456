"""The weekly report of the highest-earning shifts, and the pipelines that produce it."""

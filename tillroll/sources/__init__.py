"""Data sources and sinks: export files, lake layers, the warehouse and the run log."""

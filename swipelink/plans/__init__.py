"""End-to-end pipelines that compose operators to turn raw logs into output tables."""

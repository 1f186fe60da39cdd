"""Trip jobs: staging, facts, marts, analyses, loads, checks and models."""

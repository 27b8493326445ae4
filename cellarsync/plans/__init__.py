"""Multi-step jobs. Each takes storage paths and runs independently on earlier jobs' output."""

"""End-to-end batch jobs that read inputs, run several stages and write their output."""

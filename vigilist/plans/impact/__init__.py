"""Impact analysis for approvers: what the next sync of the main list would change, and why."""

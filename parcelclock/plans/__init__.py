"""The provinces' action plan: forward filling, reconciliation and progress tracking."""

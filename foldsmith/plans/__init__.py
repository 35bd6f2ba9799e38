"""Multi-step workflows that combine operators and learners and persist their results."""

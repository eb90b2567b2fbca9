"""Multi-step plans: replays of the scheduled loads and the stage runs."""

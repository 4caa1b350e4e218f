"""Employee jobs: masked rosters, email addresses and the reporting hierarchy."""

"""Dataset operators: staging, revenue, accounts, usage, support and checks."""

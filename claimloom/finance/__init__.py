"""Financial analytics: payments, cash flow, large losses and reserves."""

"""Column expressions for money arithmetic, event times and sale validation rules."""

"""Column expressions for prices, times, payloads and symbols."""

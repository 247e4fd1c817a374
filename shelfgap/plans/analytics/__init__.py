"""Analytics built on the marts: pass-through, squeeze episodes, price behaviour and catalogue risk."""

-- After one run over all events, the stored lines carry their whole behaviour.
SELECT * FROM line_behaviour

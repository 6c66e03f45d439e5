-- Owned locations with their place.
SELECT * FROM places JOIN owners USING (locationid)

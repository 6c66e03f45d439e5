"""Master data: organisations, locations, kiosks, menus, modifiers, customers, calendar and weather."""

-- uses: covered_outlets
SELECT site_id, outlet_id, longitude, lattitude, in_core FROM covered_outlets

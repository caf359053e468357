SELECT dmdid, avail_restrictcd = 4 AS flag_imported FROM availability

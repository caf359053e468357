SELECT dmdid, avail_restrictcd FROM availability

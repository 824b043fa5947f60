SELECT entityid, approveddate, financialcontext, statement_list FROM decoded_ratings
